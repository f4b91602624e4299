"""Chaining and aligning the matches between two texts, as it runs inside one task."""

from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise

# What a chain loses for each word that it skips in either text; a matched word gains 1.
GAP_COST = 0.04
# An extension gives up after this many edits without a gain.
PATIENCE = 3


class MaxFenwickTree:
    """The greatest of the entries before a place, in logarithmic time."""

    def __init__(self, places: int, nothing):
        self._nodes = [nothing] * (places + 1)
        self._nothing = nothing

    def enter(self, place: int, entry) -> None:
        place += 1
        while place < len(self._nodes) and self._nodes[place] < entry:
            self._nodes[place] = entry
            place += place & -place

    def before(self, place: int):
        best = self._nothing
        while place:
            best = max(best, self._nodes[place])
            place &= place - 1
        return best


def find_collinear_chains(
    matches: Sequence[tuple[int, int, int]], seed_words: int, max_gap: int
) -> Iterator[list[int]]:
    """Divide matches into chains that ascend in both texts, best first, as lists of their numbers.

    A match (x, y, reach) is a run of seeds on one diagonal, the first at x and y and the last
    ``reach`` words on. Matches come by x and don't overlap there. The cost of a gap is a sum over
    both texts, so the best predecessor is a maximum over those that end before y.
    """
    places = sorted({y + step for _, y, reach in matches for step in (0, reach)})
    rank = {y: at for at, y in enumerate(places)}
    tree = MaxFenwickTree(len(places), nothing=(0.0, -1))
    scores, previous = [], []
    for number, (x, y, reach) in enumerate(matches):
        priority, best = tree.before(rank[y])
        inherited = priority - GAP_COST * (x + y)
        previous.append(best if inherited > 0 else -1)
        scores.append(max(inherited, 0) + reach + seed_words)
        tree.enter(
            rank[y + reach], (scores[-1] + GAP_COST * (x + y + 2 * reach), number)
        )

    def bridged(earlier: int, later: int) -> bool:
        (x, y, reach), (next_x, next_y, _) = matches[earlier], matches[later]
        return max(next_x - x, next_y - y) - reach <= max_gap

    used = {-1}
    for last in sorted(range(len(matches)), key=lambda number: -scores[number]):
        if last not in used:
            chain = [last]
            while (earlier := previous[chain[-1]]) not in used and bridged(
                earlier, chain[-1]
            ):
                chain.append(earlier)
            used.update(chain)
            yield chain[::-1]


def find_similar_passages(
    own: list[int],
    other: list[int],
    corners: Sequence[tuple[int, int]],
    min_words: int,
    similarity: float,
) -> Iterator[tuple[int, int, int, int, int]]:
    """Align two texts through ascending ``corners``, and outwards from the first and the last.

    Yields the spans in both texts and the edits of each stretch that is long and similar enough.
    A stretch that is too unlike is cut at its worst gap, and both sides are tried on their own.
    """
    gaps = [
        edit_distance(own[x:to_x], other[y:to_y])
        for (x, y), (to_x, to_y) in pairwise(corners)
    ]
    spent = [0, *accumulate(gaps)]
    backwards = own[::-1], other[::-1]
    pending = [(0, len(corners) - 1)]
    while pending:
        first, last = pending.pop()
        (x, y), (to_x, to_y) = corners[first], corners[last]
        left_x, left_y, left_edits = extend_alignment(
            *backwards, len(own) - x, len(other) - y, similarity
        )
        end, other_end, right_edits = extend_alignment(
            own, other, to_x, to_y, similarity
        )
        start = len(own) - left_x
        other_start = len(other) - left_y
        if end - start < min_words:
            continue
        edits = left_edits + spent[last] - spent[first] + right_edits
        if edits <= (1 - similarity) * max(end - start, other_end - other_start) + 1e-9:
            yield start, end, other_start, other_end, edits
        elif first < last:
            worst = max(range(first, last), key=gaps.__getitem__)
            pending += [(first, worst), (worst + 1, last)]


def extend_alignment(
    own: list[int], other: list[int], x: int, y: int, similarity: float
) -> tuple[int, int, int]:
    """Where the alignment from x and y best ends in both texts, and its edits.

    A wavefront holds how far each diagonal gets with the edits so far. Edits are taken only if
    the words that they win are at least as similar as a passage must be.
    """
    front, edits = {y - x: x}, 0
    best_gain, best = -1.0, (x, y, 0)
    while front and edits <= best[2] + PATIENCE:
        following = {}
        for shift, at in front.items():
            stop = min(len(own), len(other) - shift)
            if at > stop:
                continue
            while at < stop and own[at] == other[at + shift]:
                at += 1
            if (gain := (1 - similarity) * (at - x) - edits) > best_gain + 1e-9:
                best_gain, best = gain, (at, at + shift, edits)
            for diagonal, reached in (
                (shift - 1, at + 1),
                (shift, at + 1),
                (shift + 1, at),
            ):
                if following.get(diagonal, -1) < reached:
                    following[diagonal] = reached
        front, edits = following, edits + 1
    return best


def edit_distance(one: list[int], other: list[int]) -> int:
    """The Levenshtein distance, by Myers' bit-parallel form of its table."""
    if one == other:
        return 0
    places = {}
    for place, word in enumerate(one):
        places[word] = places.get(word, 0) | 1 << place
    everywhere = (1 << len(one)) - 1
    rises, falls = everywhere, 0
    for word in other:
        equal = places.get(word, 0) | falls
        level = ((equal & rises) + rises ^ rises) | equal
        grows = (falls | ~(level | rises)) << 1 | 1
        shrinks = (level & rises) << 1
        rises = (shrinks | ~(level | grows)) & everywhere
        falls = level & grows & everywhere
    return len(other) + rises.bit_count() - falls.bit_count()

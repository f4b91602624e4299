"""Language identification by cross-parsing (Ziv and Merhav, IEEE Trans. Inf. Theory, 1993).

Each language has a suffix automaton built from labelled reference text. An input text is split
greedily into the longest phrases that occur in a reference. Each phrase costs the bits needed to
encode its position in that reference, and the language with the lowest total cost is predicted.

Texts are split into fixed-length lanes and thousands of lanes are parsed at once, so advancing all
of them takes one vectorised lookup. Every byte is parsed, and a lane boundary ends the current
phrase for all languages equally.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import expand_runs, to_struct_array
from tallyhouse.llm.words import AT_NON_LETTERS, Words, make_text_udf
from tallyhouse.operators.ranking import top_per_group

UNDETERMINED = "und"
LANE_BYTES = 256
CHUNK_CHARACTERS = 256
# All automata are serialised to every task, at about 12 bytes per byte of reference text.
MAX_REFERENCE_CHARACTERS = 1 << 24
# Phrase costs overstate the evidence, so a margin of this many bits counts as doubling the odds.
BITS_PER_DOUBLING = 8

_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with a packed automaton and a per-phrase bit cost for each language."""

    languages: list[str]
    automata: list[np.ndarray]
    phrase_bits: list[float]

    @classmethod
    def fit(
        cls, labelled: DataFrame, pieces_per_language: int = 500
    ) -> "LanguageIdentifier":
        """Fit on ``text`` and ``lang``, ignoring rows with no language or no letters.

        Each reference is a bounded sample: about ``pieces_per_language`` texts are sampled by hash
        and split into 256-character chunks, and up to ``pieces_per_language`` distinct chunks are
        kept.
        """
        valid_rows = (
            labelled.select("lang", "text")
            .dropna()
            .filter(F.col("text").rlike(_LETTER))
        )
        max_langs = MAX_REFERENCE_CHARACTERS // (pieces_per_language * CHUNK_CHARACTERS)
        counts = (
            valid_rows.groupBy("lang")
            .agg(F.count_distinct(F.xxhash64("text")))
            .take(max_langs + 1)
        )
        if len(counts) > max_langs:
            raise ValueError(f"over {max_langs} languages; lower pieces_per_language")
        if not counts:
            return cls([], [], [])
        num_texts = F.create_map(*[F.lit(value) for row in counts for value in row])[
            F.col("lang")
        ]
        chunk_array = F.regexp_extract_all(
            "text", F.lit(f"(?s).{{1,{CHUNK_CHARACTERS}}}"), 0
        )
        chunks = (
            valid_rows.filter(
                F.pmod(F.xxhash64("text"), num_texts) < pieces_per_language
            )
            .select("lang", F.explode(chunk_array).alias("text"))
            .distinct()
        )
        hash_order = [F.xxhash64("text"), "text"]
        references = (
            top_per_group(chunks, ["lang"], hash_order, pieces_per_language, "place")
            .repartition(4 * len(counts), "lang")
            .groupBy("lang")
            .applyInArrow(_build_reference, "lang string, automaton binary, size long")
        )
        languages, automata, sizes = zip(*sorted(references.collect()))
        return cls(
            list(languages),
            [np.frombuffer(automaton, np.uint32) for automaton in automata],
            # A phrase encodes either a position in the reference or one literal byte.
            [math.log2(size + 256) for size in sizes],
        )

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score``, the prediction's normalised probability from 0 to 1.

        Only ``text`` is used, lowercased and stripped of ASCII digits and punctuation. A text that
        is null or has no letters gets "und" with a score of 0, as does every text if the model has
        no languages. Ties go to the language whose name sorts first.
        """
        pred = make_text_udf(self._guess, "lang string, score double")("text")
        return documents.withColumns(
            {"lang_pred": pred["lang"], "score": pred["score"]}
        )

    def _guess(self, texts: pa.Array) -> pa.StructArray:
        if not self.languages:
            return to_struct_array(
                lang=pa.repeat(UNDETERMINED, len(texts)), score=np.zeros(len(texts))
            )
        lanes, text_idx = _split_into_lanes(texts)
        phrase_counts = [
            np.bincount(text_idx, count_phrases(automaton, lanes), len(texts))
            for automaton in self.automata
        ]
        bits = np.transpose(phrase_counts) * self.phrase_bits
        odds = np.exp2((bits.min(axis=1, keepdims=True) - bits) / BITS_PER_DOUBLING)
        has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
        return to_struct_array(
            lang=pc.if_else(
                has_letter, pc.take(self.languages, bits.argmin(axis=1)), UNDETERMINED
            ),
            score=pc.if_else(has_letter, 1 / odds.sum(axis=1), 0.0),
        )


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of all letter runs, each followed by a space, and each text's offset."""
    words = Words(pc.utf8_lower(texts), AT_NON_LETTERS)
    letters, starts = words.spaced()
    return letters, starts[words.bounds]


def _split_into_lanes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded byte matrix indexed by step and lane, and each lane's text index."""
    letters, bounds = _extract_letters(texts)
    text_idx, lane_idx = expand_runs(-(-np.diff(bounds) // LANE_BYTES))
    starts = bounds[text_idx] + lane_idx * LANE_BYTES
    padded = np.append(letters, np.zeros(LANE_BYTES, np.uint8))
    lanes = np.lib.stride_tricks.sliding_window_view(padded, LANE_BYTES)[starts]
    lanes *= np.arange(LANE_BYTES) < (bounds[text_idx + 1] - starts)[:, None]
    return np.ascontiguousarray(lanes.T).astype(np.uint32), text_idx


def _build_reference(chunks: pa.Table) -> pa.Table:
    letters, _ = _extract_letters(chunks.sort_by("place")["text"].combine_chunks())
    automaton = pack_transitions(build_suffix_automaton(letters.tobytes())).tobytes()
    return pa.table(
        {"lang": chunks["lang"][:1], "automaton": [automaton], "size": [len(letters)]}
    )


def build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Return each state's transitions. Paths from state 0 are exactly the text's substrings."""
    transitions = [{}]
    suffix_link = [-1]
    depth = [0]
    last = 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        depth.append(depth[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if depth[target] == depth[state] + 1:
            suffix_link[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_link.append(suffix_link[target])
        depth.append(depth[state] + 1)
        suffix_link[target] = suffix_link[last] = clone
        while state >= 0 and transitions[state][byte] == target:
            transitions[state][byte] = clone
            state = suffix_link[state]
    return transitions


def pack_transitions(transitions: list[dict[int, int]]) -> np.ndarray:
    """Pack all transitions into one row-displacement table small enough for the CPU cache.

    Each state gets a unique offset, with state 0 at offset 0. Its transition on a byte (never 0) is
    stored at offset + byte, with the next state's offset in the high bits and the byte itself in
    the low 8 bits as a check.
    """
    capacity = 2 * sum(map(len, transitions)) + 1024
    used_slots, used_offsets = bytearray(capacity), bytearray(capacity)
    offsets, search_from = [0] * len(transitions), {}
    # Place states with the most transitions first, so single-transition states can fill the gaps.
    for state in [
        0,
        *sorted(range(1, len(transitions)), key=lambda state: -len(transitions[state])),
    ]:
        labels = sorted(transitions[state]) or [0]
        shape = len(labels), labels[0]
        offset = search_from.get(shape, 0)
        while used_offsets[offset] or any(
            used_slots[offset + label] for label in labels
        ):
            offset = (
                used_slots.find(0, used_offsets.find(0, offset + 1) + labels[0])
                - labels[0]
            )
        offsets[state], search_from[shape], used_offsets[offset] = offset, offset, 1
        for label in labels:
            used_slots[offset + label] = 1
        if offset + 1024 > len(used_slots):
            used_slots += bytes(capacity)
            used_offsets += bytes(capacity)
    table = [0] * (max(offsets) + 256)
    for offset, targets in zip(offsets, transitions):
        for label, target in targets.items():
            table[offset + label] = offsets[target] << 8 | label
    return np.array(table, np.uint32)


def count_phrases(automaton: np.ndarray, lanes: np.ndarray) -> np.ndarray:
    """Count greedy longest matches per lane. A byte missing from the reference counts as one."""
    dead_state = len(automaton)
    restart_states = np.where(
        automaton[:256] & 0xFF == np.arange(256), automaton[:256] >> 8, dead_state
    )
    states = np.full(lanes.shape[1], dead_state, np.uint32)
    phrase_counts = np.zeros(lanes.shape[1], np.uint16)
    automaton = np.append(automaton, np.zeros(256, np.uint32))
    for input_bytes in lanes:
        transitions = automaton.take(states + input_bytes)
        is_mismatch = transitions & 0xFF != input_bytes
        phrase_counts += is_mismatch & (input_bytes != 0)
        states = np.where(
            is_mismatch, restart_states.take(input_bytes), transitions >> 8
        )
    return phrase_counts

SELECT *, coalesce(CASE
    WHEN country = 'India' THEN CASE
        WHEN state IN ('MH', 'GJ', 'RJ') THEN 'West'
        WHEN state IN ('KA', 'TN', 'TS', 'AP', 'KL') THEN 'South'
        WHEN state IN ('UP', 'WB', 'DL') THEN 'North' END
    WHEN country = 'Australia' THEN CASE state
        WHEN 'VIC' THEN 'SouthEast' WHEN 'WA' THEN 'West' WHEN 'NSW' THEN 'East' WHEN 'QLD' THEN 'NorthEast' END
    WHEN country = 'United Kingdom' THEN CASE state
        WHEN 'ENG' THEN 'England' WHEN 'WLS' THEN 'Wales' WHEN 'NIR' THEN 'Northern Ireland' WHEN 'SCT' THEN 'Scotland' END
    WHEN country = 'United States' THEN CASE
        WHEN state IN ('MA', 'NJ', 'NY') THEN 'NorthEast'
        WHEN state IN ('FL', 'TX') THEN 'South'
        WHEN state = 'CA' THEN 'West' END
    WHEN country IN ('United Arab Emirates', 'United Arab Emirated') THEN CASE state
        WHEN 'AUH' THEN 'Abu Dhabi' WHEN 'DU' THEN 'Dubai' WHEN 'SHJ' THEN 'Sharjah' END
    WHEN country = 'Singapore' AND state = 'SG' THEN 'Singapore'
    WHEN country = 'Canada' THEN CASE
        WHEN state IN ('BC', 'AB') THEN 'West'
        WHEN state IN ('ON', 'QC', 'NS') THEN 'East'
        WHEN state = 'IL' THEN 'Other' END
    END, 'other') AS region
FROM silver_customers

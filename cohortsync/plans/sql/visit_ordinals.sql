-- Visit codes as integer ordinals.
SELECT ID, RID, VISCODE, CAST(NULLIF(regexp_extract(VISCODE, 'y(\d+)', 1), '') AS INTEGER) AS visit FROM uds_a1subdemo WHERE VISCODE IS NOT NULL

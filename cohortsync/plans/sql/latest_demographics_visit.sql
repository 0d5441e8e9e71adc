-- The demographics row of each participant's latest visit, values as exported.
WITH ranked AS (
  SELECT *, CAST(NULLIF(regexp_extract(VISCODE, 'y(\d+)', 1), '') AS INTEGER) AS visit,
    row_number() OVER (PARTITION BY RID ORDER BY CAST(NULLIF(regexp_extract(VISCODE, 'y(\d+)', 1), '') AS INTEGER) DESC, ID DESC) AS rn
  FROM uds_a1subdemo
  WHERE VISCODE IS NOT NULL
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1

-- Full outer join of demographics and neuropsychology rows on participant and visit code.
SELECT coalesce(a.RID, c.RID) AS RID, coalesce(a.VISCODE, c.VISCODE) AS VISCODE, a.ID AS a1_id, c.ID AS c1_id
FROM uds_a1subdemo a FULL OUTER JOIN uds_c1npsyb c ON a.RID = c.RID AND a.VISCODE = c.VISCODE

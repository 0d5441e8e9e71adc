-- Visits held by more than one distinct row id, per form.
SELECT 'a1' AS form, RID, VISCODE, count(DISTINCT ID) AS n_ids FROM uds_a1subdemo WHERE VISCODE IS NOT NULL GROUP BY RID, VISCODE HAVING count(DISTINCT ID) > 1
UNION ALL
SELECT 'c1', RID, VISCODE, count(DISTINCT ID) FROM uds_c1npsyb WHERE VISCODE IS NOT NULL GROUP BY RID, VISCODE HAVING count(DISTINCT ID) > 1
UNION ALL
SELECT 'a5', RID, VISCODE, count(DISTINCT ID) FROM uds_a5subhst WHERE VISCODE IS NOT NULL GROUP BY RID, VISCODE HAVING count(DISTINCT ID) > 1

-- Eight screening columns restored from version 1, NULLs included.
WITH v AS (SELECT * FROM version_control WHERE migration_id = 1),
cand AS (SELECT m.id AS mid, v.*, (v.subject_id = m.id) AS own FROM tbl_subject m JOIN v ON v.adrc_long_id = m.adrc_long_id),
pick AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mid ORDER BY own DESC) AS rn FROM cand) WHERE rn = 1)
SELECT s.subject_id, CASE WHEN p.mid IS NOT NULL THEN p.ad_disease_modifying ELSE s.ad_disease_modifying END AS ad_disease_modifying, CASE WHEN p.mid IS NOT NULL THEN p.ad_symptomatic ELSE s.ad_symptomatic END AS ad_symptomatic, CASE WHEN p.mid IS NOT NULL THEN p.ms_cancer ELSE s.ms_cancer END AS ms_cancer, CASE WHEN p.mid IS NOT NULL THEN p.ms_diabetes_insulindep ELSE s.ms_diabetes_insulindep END AS ms_diabetes_insulindep, CASE WHEN p.mid IS NOT NULL THEN p.ms_headtraum_wloss ELSE s.ms_headtraum_wloss END AS ms_headtraum_wloss, CASE WHEN p.mid IS NOT NULL THEN p.ms_psychiatric_dx ELSE s.ms_psychiatric_dx END AS ms_psychiatric_dx, CASE WHEN p.mid IS NOT NULL THEN p.ms_stroke ELSE s.ms_stroke END AS ms_stroke, CASE WHEN p.mid IS NOT NULL THEN p.screen_contact_memory_prob ELSE s.contact_memory_prob END AS contact_memory_prob, s.ms_famhxad
FROM tbl_subject_screen s LEFT JOIN pick p ON s.subject_id = p.mid

-- Master rows widened with screening and recruitment rows.
SELECT m.id, m.adrc_long_id, s.ad_disease_modifying, s.ad_symptomatic, s.ms_cancer, s.ms_diabetes_insulindep, s.ms_headtraum_wloss, s.ms_psychiatric_dx, s.ms_stroke, s.contact_memory_prob, s.ms_famhxad, r.referral_source_combo, r.referral_comments
FROM tbl_subject m
LEFT JOIN tbl_subject_screen s ON m.id = s.subject_id
LEFT JOIN tbl_recruitment r ON m.id = r.subject_id

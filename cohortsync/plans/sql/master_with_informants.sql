-- Master rows widened with every informant.
SELECT m.id, m.adrc_long_id, c.id AS contact_id, c.relationship_with_subject
FROM tbl_subject m LEFT JOIN tbl_subject_contacts c ON m.id = c.subject_id AND c.contact_type = 'Informant'

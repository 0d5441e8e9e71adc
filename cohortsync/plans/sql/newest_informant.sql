-- Each subject's informant with the highest contact id.
SELECT id, subject_id, contact_type, relationship_with_subject FROM (
  SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY id DESC) AS rn
  FROM tbl_subject_contacts WHERE contact_type = 'Informant' AND subject_id IS NOT NULL
) WHERE rn = 1

-- Contacts of type exactly 'Informant'.
SELECT * FROM tbl_subject_contacts WHERE contact_type = 'Informant'

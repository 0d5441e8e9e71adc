"""Code maps of the study's export forms: integer code -> text label.

The labels must match the operational database exactly, so they are stated here as
given by the study's data dictionary, in code order.
"""

from __future__ import annotations

# Marital status (MARISTAT).
MARITAL_STATUS_MAP = {
    1: "Married",
    2: "Widowed",
    3: "Divorced",
    4: "Separated",
    5: "Never married",
    6: "Living as married",
    8: "Other",
    9: "Unknown",
}

# Sex at birth (BIRTHSEX).
BIRTHSEX_MAP = {
    1: "Male",
    2: "Female",
    8: "Prefer not to answer",
    9: "Don't know",
}

# Highest level of education (LVLEDUC).
LVLEDUC_MAP = {
    1: "Less than high school",
    2: "High school or GED",
    3: "Some college",
    4: "Bachelor's degree",
    5: "Master's degree",
    6: "Doctorate",
    9: "Don't know",
}

# Military service (SERVED); 0 is deliberately not listed.
VETERAN_MAP = {
    1: "Yes",
    2: "No",
    9: "Unknown",
}

# Memory concern (MEMWORS).
MEMWORS_MAP = {
    0: "No",
    1: "Yes, but this does not worry me",
    2: "Yes, and this worries me",
    9: "Don't know / Prefer not to answer",
}

# Referral source (REFERSC); note the typographic apostrophe in code 6.
REFERSC_MAP = {
    1: "Self-referral",
    2: "Non-professional contact (spouse/partner, relative, friend, coworker, etc.)",
    3: "ADC participant referral",
    4: "ADC clinician, staff, or investigator referral",
    5: "Nurse, doctor, or other health care provider",
    6: "Other research study clinician/staff/investigator (non-ADC, e.g., ADNI, Women’s Health Initiative)",
    8: "Other",
    9: "Unknown",
    90: "Promotora",
}

# Language (LANG, MMSELAN, LANGEASIEST).
LANG_MAP = {
    1: "English",
    2: "Spanish",
    3: "Other",
}

# Informant's relationship to the participant (INRELTO).
INRELTO_MAP = {
    1: "Spouse/partner",
    2: "Child",
    3: "Sibling",
    4: "Other relative",
    5: "Friend/neighbor",
    6: "Paid caregiver/provider",
    7: "Other (specify)",
}

# Yes / no questions.
YES_NO_MAP = {
    0: "No",
    1: "Yes",
    9: "Unknown",
}

# Cancer and diabetes status; shipped for completeness, the study mapping uses YES_NO_MAP.
CANCER_DIABETES_STATUS_MAP = {
    0: "Absent",
    1: "Recent/active",
    2: "Remote/inactive",
    9: "Unknown",
}

# Language proficiency (ENGPRS, SPANPRS, OTH1PRS).
LANGUAGE_PROFICIENCY_MAP = {
    0: "Unknown",
    1: "Almost None",
    2: "Very Poor",
    3: "Fair",
    4: "Functional",
    5: "Good",
    6: "Very Good",
    7: "Like Native",
}

CODE_MAPS = {
    "MARITAL_STATUS_MAP": MARITAL_STATUS_MAP,
    "BIRTHSEX_MAP": BIRTHSEX_MAP,
    "LVLEDUC_MAP": LVLEDUC_MAP,
    "VETERAN_MAP": VETERAN_MAP,
    "MEMWORS_MAP": MEMWORS_MAP,
    "REFERSC_MAP": REFERSC_MAP,
    "LANG_MAP": LANG_MAP,
    "INRELTO_MAP": INRELTO_MAP,
    "YES_NO_MAP": YES_NO_MAP,
    "CANCER_DIABETES_STATUS_MAP": CANCER_DIABETES_STATUS_MAP,
    "LANGUAGE_PROFICIENCY_MAP": LANGUAGE_PROFICIENCY_MAP,
}

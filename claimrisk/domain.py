"""Domain constants for behaviour-therapy billing and the federal exclusion list."""

SEED = 42

# Procedure codes for adaptive behaviour therapy, and the three with the highest reimbursement per unit.
THERAPY_CODES = ("97151", "97152", "97153", "97154", "97155", "97156", "97157", "97158")
HIGH_PAYING_CODES = ("97151", "97155", "97156")

# Technician and behaviour analyst credentials, and the procedure codes that require an analyst.
TECHNICIAN_CREDENTIAL = "RBT"
ANALYST_CREDENTIALS = ("BCBA", "BCBA-D")
ANALYST_CODES = ("97151", "97155", "97156")

# Inclusive ranges for school age and school hours.
SCHOOL_AGES = (5, 18)
SCHOOL_HOURS = (8, 14)

# Place-of-service codes: the provider's office, and the patient's home and school.
PROVIDER_PLACES = ("11",)
PATIENT_PLACES = ("12", "03")

# Fixed-date US federal holidays as (month, day). Those on a weekend are not shifted to an observed date.
FIXED_HOLIDAYS = ((1, 1), (6, 19), (7, 4), (11, 11), (12, 25))
# Floating holidays as (month, weekday, occurrence in the month). Weekday 0 is Monday; occurrence -1 is the last.
FLOATING_HOLIDAYS = (
    (1, 0, 3),
    (2, 0, 3),
    (5, 0, -1),
    (9, 0, 1),
    (10, 0, 2),
    (11, 3, 4),
)

# Labels for the known fraud patterns recorded on a provider.
FRAUD_PATTERNS = (
    "upcoding",
    "excessive_hours",
    "phantom_billing",
    "credential_fraud",
    "school_hours_billing",
    "weekend_anomaly",
    "network_fraud",
)

# Keywords in an exclusion's specialty or employer type that classify it as therapy-related.
THERAPY_KEYWORDS = (
    "BEHAVIORAL ANALYST",
    "BEHAVIOR ANALYST",
    "APPLIED BEHAVIOR",
    "BEHAVIORAL HEALTH",
    "AUTISM",
    "ABA",
    "BEHAVIORAL THERAPY",
    "MENTAL HEALTH",
    "PSYCHOLOGIST",
    "PSYCHOLOGY",
    "COUNSELOR",
    "SOCIAL WORKER",
    "DEVELOPMENTAL",
    "SPEECH",
    "OCCUPATIONAL THERAPY",
)

# Keywords that classify an exclusion as non-therapy healthcare.
OTHER_HEALTHCARE_KEYWORDS = (
    "HOME HEALTH",
    "NURSING",
    "PHARMACY",
    "PHYSICIAN",
    "CLINIC",
    "HOSPITAL",
    "LABORATORY",
    "DME",
    "AMBULANCE",
    "PERSONAL CARE",
)

# Statute codes from section 1128 of the Social Security Act, mapped to their published exclusion reasons.
EXCLUSION_REASONS = {
    "1128a1": "Conviction - Program-Related Crimes",
    "1128a2": "Conviction - Patient Abuse/Neglect",
    "1128a3": "Conviction - Healthcare Fraud Felony",
    "1128a4": "Conviction - Controlled Substance Felony",
    "1128b1": "Misdemeanor - Healthcare Fraud",
    "1128b2": "Misdemeanor - Other Fraud",
    "1128b4": "License Revocation/Suspension",
    "1128b5": "Exclusion from State Program",
    "1128b6": "Excessive Claims/Furnishing Unnecessary Services",
    "1128b7": "Fraud/Kickbacks/Other Prohibited Activities",
    "1128b8": "Ownership of Sanctioned Entity",
    "1128b14": "Default on Student Loan",
    "1128b15": "Individuals Controlling Sanctioned Entity",
    "1128b16": "Making False Statement",
}

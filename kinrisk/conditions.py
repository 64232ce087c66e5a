"""Clinical definitions for the opioid study."""

from kinrisk.operators.codes import Condition

# Poisoning by any opioid: ICD-9 965.0 and E850.0-E850.2, ICD-10 T40.0-T40.4.
OPIOID_OVERDOSE = Condition(
    "opioid_overdose",
    "Opioid Overdose",
    roots={9: ["9650"], 10: ["T400", "T401", "T402", "T403", "T404"]},
    exact={9: ["E8500", "E8501", "E8502"]},
)

# Opioid poisoning, excluding heroin, adverse effects and underdosing.
PHARMACEUTICAL_OVERDOSE = Condition(
    "pharmaceutical_overdose",
    "Pharmaceutical Opioid Overdose",
    roots={
        10: [
            stem + intent
            for stem in ("T400X", "T402X", "T403X", "T404X")
            for intent in "1234"
        ]
    },
    exact={9: ["9650", "96500", "96502", "96509", "E8501", "E8502"]},
)

OPIOID_DEPENDENCE = Condition(
    "opioid_dependence", "Opioid Dependence or Abuse", groups=["dependence"]
)

OUTCOME_DEFINITIONS = {
    "overdose": OPIOID_OVERDOSE,
    "pharmaceutical": PHARMACEUTICAL_OVERDOSE,
    "dependence": OPIOID_DEPENDENCE,
}

# ICD-10 underlying causes of death by drug poisoning: X40-X44, X60-X64, X85 and Y10-Y14.
POISONING_CAUSES = (
    "X40 X41 X42 X43 X44 X60 X61 X62 X63 X64 X85 Y10 Y11 Y12 Y13 Y14".split()
)

# ICD-10 contributing causes of death that involve a pharmaceutical opioid.
OPIOID_CAUSES = ["T402", "T403"]

# Indications for opioid prescriptions, in priority order for diagnoses on the same day.
INDICATIONS = {"cancer": "chronic", "kidney_stone": "acute", "surgery": "acute"}

# Overdose risk factors, with their weights in the comorbidity index.
RISK_FACTOR_WEIGHTS = {
    "hiv": 6,
    "liver": 1,
    "kidney": 2,
    "lung": 1,
    "diabetes": 1,
    "heart": 1,
    "cancer": 2,
    "depression": 0,
    "anxiety": 0,
    "mood": 0,
    "tobacco": 0,
    "drug_use": 0,
    "alcohol": 0,
    "pain": 0,
}

# Therapeutic classes whose recent use is a covariate.
COMEDICATIONS = ("benzodiazepine", "stimulant", "antidepressant")

# Lower bounds of the second and third dose bands, in monthly morphine milligram equivalents (MME).
OWN_DOSE_CUTOFFS = (120, 225)
HOUSEHOLD_DOSE_CUTOFFS = (200, 600)

# Minimum MME per pill, patch or ml for a high-potency opioid.
HIGH_POTENCY_THRESHOLD = 10

# Lower bounds of the 'some' and 'many' quantity bands, in units per month.
QUANTITY_CUTOFFS = (30, 90)

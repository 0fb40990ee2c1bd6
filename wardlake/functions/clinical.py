"""Clinical vocabularies: ICD-10 chapters, note categories, variant significance, lab tests."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.functions.keywords import first_matching_label
from wardlake.functions.text import UNKNOWN

# Inclusive code block range of each ICD-10 chapter. Codes starting with U are unmapped.
ICD10_CHAPTERS = {
    "Infectious and parasitic": ("A00", "B99"),
    "Neoplasms": ("C00", "D48"),
    "Blood/immune": ("D49", "D99"),
    "Endocrine/metabolic": ("E00", "E99"),
    "Mental/behavioral": ("F00", "F99"),
    "Nervous system": ("G00", "G99"),
    "Eye": ("H00", "H59"),
    "Ear": ("H60", "H99"),
    "Circulatory": ("I00", "I99"),
    "Respiratory": ("J00", "J99"),
    "Digestive": ("K00", "K99"),
    "Skin": ("L00", "L99"),
    "Musculoskeletal": ("M00", "M99"),
    "Genitourinary": ("N00", "N99"),
    "Pregnancy/childbirth": ("O00", "O99"),
    "Perinatal": ("P00", "P99"),
    "Congenital": ("Q00", "Q99"),
    "Symptoms/signs": ("R00", "R99"),
    "Injury/poisoning": ("S00", "T99"),
    "External causes": ("V00", "Y99"),
    "Health services": ("Z00", "Z99"),
}

OTHER = "other"

# Keywords for each standard note category. The first matching category takes precedence.
NOTE_KEYWORDS = {
    "admission": ("admit", "admission", "intake", "evaluation"),
    "discharge": ("discharge", "d/c", "dc"),
    "lab_review": ("lab", "test", "result", "review"),
    "nursing": ("nursing", "nurse", "rn", "progress documentation"),
    "consultation": ("consult", "specialist"),
    "progress": ("progress", "rounding", "follow-up", "daily"),
    "procedure": ("procedure", "interventional", "surgery", "operative"),
}
NOTE_CATEGORIES = (*NOTE_KEYWORDS, OTHER)

# Clinical significance values that count as high risk, and those with their own chart category.
HIGH_RISK_SIGNIFICANCE = ("pathogenic", "likely pathogenic")
CHARTED_SIGNIFICANCE = (*HIGH_RISK_SIGNIFICANCE, "uncertain significance", "benign")

# Lab tests included in trends and charts, with their reference ranges.
TRACKED_TESTS = {"hba1c": (4.0, 5.7), "creatinine": (0.7, 1.3)}

# HbA1c threshold (%) above which diabetes is considered poorly controlled.
HBA1C_LIMIT = 7.0


def icd10_block(code: Column | str) -> Column:
    """Extract the letter and two-digit number (e.g. `D07`) from a possibly malformed code.

    Uses the first two digits found anywhere in the code, or 99 if there are none.
    """
    digits = F.substring(F.regexp_replace(code, "[^0-9]+", ""), 1, 2)
    number = F.lpad(F.coalesce(F.nullif(digits, F.lit("")), F.lit("99")), 2, "0")
    letter = F.nullif(F.regexp_extract(code, r"\A[A-Za-z]", 0), F.lit(""))
    return F.concat(F.upper(letter), number)


def icd10_chapter(block: Column) -> Column:
    """Map an `icd10_block` to its ICD-10 chapter."""
    return F.coalesce(
        *(
            F.when(block.between(*bounds), chapter)
            for chapter, bounds in ICD10_CHAPTERS.items()
        ),
        F.lit(UNKNOWN),
    )


def categorize_note_title(title: Column | str) -> Column:
    """Map a note title to a standard category using the keyword rules."""
    return F.coalesce(first_matching_label(F.lower(title), NOTE_KEYWORDS), F.lit(OTHER))


def normalize_note_category(label: Column) -> Column:
    """Replace non-standard note categories with `other`, preserving nulls."""
    return F.when(label.isin(*NOTE_CATEGORIES), label).when(F.isnotnull(label), OTHER)


def is_high_risk_variant(significance: Column | str) -> Column:
    """Whether a variant is pathogenic or likely pathogenic."""
    return F.lower(significance).isin(*HIGH_RISK_SIGNIFICANCE)


def significance_class(significance: Column | str) -> Column:
    """Map a variant's clinical significance to its chart category."""
    normalized = F.lower(significance)
    return F.when(normalized.isin(*CHARTED_SIGNIFICANCE), normalized).otherwise(OTHER)


def matches_test_name(test_name: Column | str, keyword: str) -> Column:
    """Check whether a test name contains `keyword`, so names such as `hba1c_poc` also match."""
    return F.contains(F.lower(test_name), F.lit(keyword))


def is_tracked_test(test_name: Column | str) -> Column:
    """Check whether a test name matches any tracked test."""
    return F.greatest(*(matches_test_name(test_name, test) for test in TRACKED_TESTS))


def match_tracked_tests(test_name: Column | str) -> Column:
    """Return an array of the tracked tests matching a test name, usually zero or one."""
    return F.array_compact(
        F.array(
            *(
                F.when(matches_test_name(test_name, test), test)
                for test in TRACKED_TESTS
            )
        )
    )


def is_high_hba1c(test_name: Column | str, test_value: Column) -> Column:
    """Check whether a lab result is an HbA1c above `HBA1C_LIMIT`."""
    return matches_test_name(test_name, "hba1c") & (test_value > HBA1C_LIMIT)

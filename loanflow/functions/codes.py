"""Account labels, disclosure categories, currencies and counterparty sectors."""

# 1 to 3 are the IFRS 9 stages. 4 and 5 are purchased or originated credit-impaired (POCI) loans:
# 4 is currently performing and 5 is currently credit-impaired.
CATEGORIES = (1, 2, 3, 4, 5)
PERFORMING = (1, 2, 4)
IMPAIRED = (3, 5)
INITIAL_CATEGORY = 1

LOAN_TYPES = ("term", "rvlv")
SECTORS = ("household", "small_business", "corporate", "financial", "government")

ACCOUNT_LABEL = (
    "concat(CAST(cust AS string), '_', coalesce(CAST(unit AS string), 'NA'))"
)
LOAN_ID_FROM_LABEL = "CAST(substring_index(cust, '_', 1) AS bigint)"

# The category derived from a single snapshot, or null if its codes do not determine one.
# A write-off marks the loan as credit-impaired regardless of its stage.
SNAPSHOT_CATEGORY = """
    CASE
        WHEN poci = 'Y' THEN
            CASE WHEN wof <> 0 OR stage = 3 THEN 5 WHEN stage IS NULL OR stage IN (1, 2) THEN 4 END
        WHEN poci <> 'N' THEN NULL
        WHEN wof <> 0 THEN 3
        WHEN stage IN (1, 2, 3) THEN stage
        WHEN stage IS NULL AND poci = 'N' THEN 1
    END"""


def normalize_code(code: str) -> str:
    """Trim and lowercase a code."""
    return f"lower(trim({code}))"


def normalize_sector(sector: str = "sector") -> str:
    """Trim and lowercase a sector, mapping anything not in `SECTORS` to 'unclassified'."""
    return f"if({normalize_code(sector)} IN {SECTORS}, {normalize_code(sector)}, 'unclassified')"

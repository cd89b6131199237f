"""Post the ledger's movements as double-entry journals for the group's accounting system."""

from pyspark.sql import DataFrame

from loanflow.functions.amounts import total
from loanflow.operators.calendar import Period
from loanflow.operators.frames import summarize
from loanflow.operators.ledger import build_ledger
from loanflow.operators.write_offs import convert_write_offs_to_monthly
from loanflow.schemas import ENTRY_TOTAL_TYPE
from loanflow.sources.runs import RunStore

JOURNAL_KEY = ("unit", "ccy", "date")

OWN_ACCOUNT = "if(bal_type = 'gca', 'loans', 'allowance')"
# Transfer legs offset each other, as do the two sides of a write-off, so they need no contra entry.
CONTRA_ACCOUNT = """
    CASE
        WHEN m_type = 'm.wof' OR startswith(m_type, 'tfr.') THEN NULL
        WHEN bal_type = 'ecl' THEN 'impairment_charge'
        WHEN m_type = 'm.oth' THEN 'interest_adjustment'
        ELSE 'settlement'
    END"""


class UnbalancedJournalError(ValueError):
    """Raised when debits and credits differ for a unit, currency and month."""


def build_journal_lines(book: DataFrame, period: Period, units: DataFrame) -> DataFrame:
    """Sum debits and credits by journal, account and category for the months after the base month.

    Write-offs are converted to monthly amounts first. Reconciliation gaps have no ledger entry, so
    they are not posted.
    """
    ledger = build_ledger(
        convert_write_offs_to_monthly(book, units), period, ["unit", "ccy", "is_base"]
    )
    movements = summarize(
        ledger.filter("NOT is_base AND m_type NOT IN ('op', 'cl')"),
        [*JOURNAL_KEY, "ctgy", "bal_type", "m_type"],
        up=total("tran_ccy", "tran_ccy > 0", ENTRY_TOTAL_TYPE),
        down=total("-tran_ccy", "tran_ccy < 0", ENTRY_TOTAL_TYPE),
        entries="count(*)",
    )
    legs_expr = f"stack(2, {OWN_ACCOUNT}, up, down, {CONTRA_ACCOUNT}, down, up)"
    postings = movements.selectExpr("*", f"{legs_expr} AS (gl_account, debit, credit)")
    return summarize(
        postings.filter("gl_account IS NOT NULL"),
        [*JOURNAL_KEY, "gl_account", "ctgy"],
        debit="sum(debit)",
        credit="sum(credit)",
        postings="sum(entries)",
    )


def export_journals(lines: DataFrame, output_dir: str) -> DataFrame:
    """Publish the lines as `journals` and as `journals_csv` by month, if every journal balances.

    Both are published in one run, with their debits and credits as control totals. If the balance
    check fails, the previous run remains current.
    """
    with RunStore(lines.sparkSession, output_dir).begin() as run:
        journals = run.store("journals", lines, sums=["debit", "credit", "postings"])
        balances = summarize(
            journals, JOURNAL_KEY, difference="sum(debit) - sum(credit)"
        )
        if unbalanced := balances.filter("difference <> 0").first():
            raise UnbalancedJournalError(
                f"nothing was exported, since {unbalanced.asDict()} is unbalanced"
            )
        run.export("journals_csv", "journals", month="date_format(date, 'yyyy-MM')")
    return journals

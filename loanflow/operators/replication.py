"""Scale up a loan book for load testing by replicating it with new account ids."""

from pyspark.sql import DataFrame

from loanflow.operators.frames import derive_columns, project_columns, summarize

MAX_ID = 2**63 - 1


def replicate_book(book: DataFrame, num_copies: int) -> DataFrame:
    """Return `num_copies` copies of the book, numbered by `copy_no`. Copy 1 is the original.

    Each copy's ids are offset by the width of the book's id range to avoid collisions.
    """
    if num_copies < 1:
        raise ValueError(f"the number of copies must be at least 1, not {num_copies}")
    min_cust, max_cust = summarize(
        book, [], lowest="coalesce(min(cust), 0)", highest="coalesce(max(cust), 0)"
    ).first()
    stride = max_cust - min_cust + 1
    last_id = max_cust + (num_copies - 1) * stride
    if last_id > MAX_ID:
        raise OverflowError(
            f"{num_copies} copies need account ids up to {last_id}, beyond 64 bits"
        )
    # Use decimal arithmetic: with negative ids the offset can overflow 64 bits even if every new id fits.
    new_id_expr = f"CAST(cust + (copy_no - 1) * {stride}BD AS bigint)"
    replicated = project_columns(
        book, f"explode(sequence(1, {num_copies})) AS copy_no", "*"
    )
    return derive_columns(replicated, cust=new_id_expr)

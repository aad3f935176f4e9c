"""Table paths for the data lake."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

from forecourt.workspace import make_scratch_path


@dataclass(frozen=True)
class Lake:
    """The path of each table. Use `Lake.under` for the standard layout."""

    silver: str
    history: str
    stations: str
    outcomes: str
    findings: str
    skipped_files: str
    rejected_rows: str
    withdrawn_files: str
    differences: str
    ledger: str
    publications: str

    @classmethod
    def under(cls, root: str) -> Self:
        """Return a lake with the standard layout under `root`."""
        return cls(
            silver=f"{root}/silver/observations",
            history=f"{root}/gold/price_history",
            stations=f"{root}/gold/stations",
            outcomes=f"{root}/quality/outcomes",
            findings=f"{root}/quality/findings",
            skipped_files=f"{root}/quality/skipped_files",
            rejected_rows=f"{root}/quality/rejected_rows",
            withdrawn_files=f"{root}/quality/withdrawn_files",
            differences=f"{root}/quality/warehouse_differences",
            ledger=f"{root}/silver/ledger",
            publications=f"{root}/gold/publications",
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Return a new, empty lake in the shared scratch folder."""
        return cls.under(make_scratch_path(spark, "lake"))

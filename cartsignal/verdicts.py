"""Result and exception types that distinguish a failed validation check from a job crash."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

_MAX_VIOLATIONS_IN_MESSAGE = 10


class CheckFailed(Exception):
    """Raised when data or a model fails a validation check."""


@dataclass(frozen=True, eq=False)
class Verdict:
    """A validation report and the predicate that marks a report row as a violation."""

    complaint: str
    report: DataFrame
    is_finding: Column

    @property
    def passed(self) -> bool:
        return self.report.filter(self.is_finding).isEmpty()

    def enforce(self) -> None:
        """Raise :class:`CheckFailed` with the first few violations if the check failed."""
        violations = self.report.filter(self.is_finding).take(
            _MAX_VIOLATIONS_IN_MESSAGE
        )
        if violations:
            raise CheckFailed(
                f"{self.complaint}: {[row.asDict() for row in violations]}"
            )

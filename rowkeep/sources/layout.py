"""File formats and parsing options for a feed."""

from __future__ import annotations

from dataclasses import dataclass

DELIMITED = "csv"
WORKBOOK = "excel"

# File extensions for each format, matched case-insensitively.
EXTENSIONS = {
    DELIMITED: (".txt", ".csv"),
    WORKBOOK: (".xls", ".xlsx", ".xlsm", ".xlsb", ".obf"),
}


@dataclass(frozen=True)
class FileLayout:
    """Options for reading records from a delimited file or the first sheet of a workbook.

    Attributes:
        kind: The file format, DELIMITED or WORKBOOK.
        columns: The feed's columns. A header may list them in any order and case, and may omit some.
        delimiter: The single character that separates fields in a delimited file.
        has_header: Whether the first row holds the column names. If not, fields are mapped by position.
        skip_rows: If positive, the number of lines or sheet rows to skip before the header, including empty ones. If
            negative, the number of trailing records to skip, such as a totals row.
    """

    kind: str
    columns: tuple[str, ...] = ()
    delimiter: str = "|"
    has_header: bool = True
    skip_rows: int = 0

    def __post_init__(self) -> None:
        if self.kind not in EXTENSIONS:
            raise ValueError(
                f"Unknown kind of file {self.kind!r}; use one of {list(EXTENSIONS)}"
            )
        if len(self.delimiter) != 1 or self.delimiter in '"\r\n':
            raise ValueError(
                f"The delimiter must be one character, and no quote or line break: {self.delimiter!r}"
            )
        if len({name.lower() for name in self.columns}) < len(self.columns):
            raise ValueError(f"Column names repeat in {self.columns}")

    @property
    def extensions(self) -> tuple[str, ...]:
        return EXTENSIONS[self.kind]

    @property
    def leading_rows(self) -> int:
        return max(self.skip_rows, 0)

    @property
    def trailing_rows(self) -> int:
        return max(-self.skip_rows, 0)


def has_extension_sql(kind: str) -> str:
    """Return a SQL predicate that checks whether `file_name` has an extension of the given format."""
    extension_pattern = "|".join(
        extension.removeprefix(".") for extension in EXTENSIONS[kind]
    )
    return rf"file_name RLIKE r'(?i)\.({extension_pattern})\z'"

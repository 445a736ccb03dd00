"""Text helpers: account numbers, file names and CSV fields."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _clean_account(refs: pd.Series) -> pd.Series:
    # Python's str.strip and str.isdigit follow Unicode exactly: white space of
    # any kind is stripped, and digits are the characters of numeric type
    # Decimal or Digit (Arabic-Indic, full-width, superscripts), which Java
    # regular expressions cannot tell apart from other numerals such as 1/2.
    def clean(ref):
        if ref is None:
            return None
        s = ref.strip()
        return s if s and s.isdigit() else None

    return refs.map(clean, na_action="ignore")


def clean_account_id(ref: Column) -> Column:
    """The stripped account number when acceptable (all Unicode digits), else null."""
    return _clean_account(ref)


def account_from_file(file_name: Column) -> Column:
    """Digits after 'fills_' up to the next '_' in a file's base name, else null."""
    base = F.regexp_extract(file_name, r"([^/]*)$", 1)
    digits = F.regexp_extract(base, r"^fills_([0-9]+)_", 1)
    return F.when(digits != "", digits)


def folder_of(file_name: Column) -> Column:
    """Text before the last '/', or '' when there is none."""
    return F.regexp_extract(file_name, r"^(.*)/[^/]*$", 1)


# A comma and one CSV field under RFC 4180: a quoted field with doubled quotes
# inside, or a run of characters without a comma. The possessive groups keep the
# match from recursing, whatever the length of a field.
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'


def split_csv_line(line: Column) -> Column:
    """A CSV line to its fields as ARRAY<STRING>, quotes removed and doubled quotes undone."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )

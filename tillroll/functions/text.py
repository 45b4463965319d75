"""Text expressions: matching keys, generated emails, screen labels, hashes."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Screen labels of the four payment codes, as the shop's pages show them.
PAYMENT_LABELS = {"cash": "Cash", "card": "Card", "alipay": "Alipay", "wechat": "WeChat Pay"}


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(c: ColumnOrName) -> Column:
    """Matching key of a name: ASCII a-z upper-cased, everything else kept.

    No trimming, and non-ASCII letters are left alone, so 'émile roy' and
    'Émile Roy' have different keys.  Idempotent.
    """
    return F.translate(_col(c), string.ascii_lowercase, string.ascii_uppercase)


def is_blank(c: ColumnOrName) -> Column:
    """NULL or the empty string; white space counts as a value."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def blank_to_null(c: ColumnOrName) -> Column:
    """'' becomes NULL; any other value, white space included, is kept."""
    return F.nullif(_col(c), F.lit(""))


def email_from_name(c: ColumnOrName, domain: str = "example.com") -> Column:
    """Login email derived from a name: lower case, each space a dot, then the domain."""
    return F.concat(F.replace(F.lower(_col(c)), F.lit(" "), F.lit(".")), F.lit("@" + domain))


def payment_label(c: ColumnOrName) -> Column:
    """Label of a payment code; other values, '' and NULL are returned unchanged."""
    c = _col(c)
    out = c
    for code, label in reversed(PAYMENT_LABELS.items()):
        out = F.when(c == F.lit(code), F.lit(label)).otherwise(out)
    return out


def preference_type_label(c: ColumnOrName) -> Column:
    """'milk_type' -> 'Milk Type'.

    The first '_' becomes a space; then each ASCII letter that starts a run of
    [A-Za-z0-9_] is upper-cased.  The rest of the text keeps its case.
    """
    spaced = F.regexp_replace(_col(c), r"^([^_]*)_", "$1 ")
    words = F.split(spaced, r"(?<![A-Za-z0-9_])(?=[a-z])")
    return F.array_join(
        F.transform(
            words, lambda w: F.concat(name_key(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30))
        ),
        "",
    )


def preference_value_label(type_col: ColumnOrName, value_col: ColumnOrName) -> Column:
    """Readable value: options get a capital and lose their first '-', payments a label."""
    t, v = _col(type_col), _col(value_col)
    option = F.concat(
        F.upper(F.substring(v, 1, 1)),
        F.regexp_replace(F.substring(v, 2, 1 << 30), r"^([^-]*)-", "$1 "),
    )
    return (
        F.when(t.isin("milk_type", "ice_level"), option)
        .when(t == F.lit("payment_method"), payment_label(v))
        .otherwise(v)
    )


def credential_hash(c: ColumnOrName) -> Column:
    """Unsalted lower-case hex SHA-256 of the UTF-8 text.

    Kept only for compatibility with stored member hashes; it is not a safe way
    to store passwords.
    """
    return F.sha2(_col(c), 256)

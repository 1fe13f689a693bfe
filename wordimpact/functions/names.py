"""Company-name normalization.

One company is spelled many ways in the feeds: upper or lower case, extra or
no-break spaces, tabs, decomposed accents.  ``norm_name`` folds the
differences that carry no meaning while keeping accents, so that ``Química``
and ``QUIMICA`` stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordimpact.functions.udf import nfc

# Any run of white space, the no-break space included.
SPACE_RUN = r"[\s\p{Z}]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_name(c: str | Column) -> Column:
    """Unicode NFC form, white-space runs made one space, trimmed, upper-cased.

    NFC runs in Python (see ``functions.udf``); apply this to distinct names
    after a pre-aggregation when the input is large.
    """
    one_space = F.regexp_replace(nfc(_col(c)), SPACE_RUN, " ")
    return F.upper(F.regexp_replace(one_space, r"^ | $", ""))


# Registry layout of a company id: NN.NNN.NNN/NNNN-NN.
COMPANY_ID_PATTERN = r"^[0-9]{2}\.[0-9]{3}\.[0-9]{3}/[0-9]{4}-[0-9]{2}\z"


def is_well_formed_company_id(c: str | Column) -> Column:
    """True when an id follows the registry layout (check digits not verified)."""
    return F.coalesce(_col(c).rlike(COMPANY_ID_PATTERN), F.lit(False))

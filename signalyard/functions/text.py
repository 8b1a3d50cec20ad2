"""Text in one standard form, which Spark's own functions cannot compose."""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def standard_form(text: str | None) -> str | None:
    """Composed Unicode (NFC) in upper case, without white space around it; None stays None."""
    if text is None:
        return None
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", text).strip(WHITE_SPACE).upper())


def standard_forms(df: DataFrame, *columns: str) -> DataFrame:
    """``text, standard`` for every different non-NULL text in ``columns``.

    Python sees each text once, in Arrow batches, however often it occurs.
    """

    def standardized(batches):
        for batch in batches:
            yield batch.assign(standard=batch["text"].map(standard_form))

    every = F.explode(F.array(*[F.col(f"`{c}`") for c in columns]))
    texts = df.select(every.alias("text")).where(F.col("text").isNotNull()).distinct()
    return texts.mapInPandas(standardized, "text string, standard string")

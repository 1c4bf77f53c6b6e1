"""SpotSigs fingerprints: which content words follow the common words of a text.

Each common word (an anchor) and the content words right after it form one
signature.  Navigation bars, tables and lists hold few common words, so the
signatures come from the running text.  A fingerprint is the set of a text's signatures, and the
likeness of two texts is the Jaccard coefficient of their sets.
"""

from __future__ import annotations

import base64
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salewatch.llm.words import BLANKS, mix, split_words

#: Frequent function words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from have in is it of on or that the this to was were with "
    "als auch auf das dem den der des die ein eine ist mit nicht sich und von zu "
    "au ce dans de des du en est et la le les ne pas pour que qui sur un une "
    "al como con del el lo los las más no para por se su una y"
).split()
SEPARATORS = BLANKS + b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
CHAIN = 2


def _signatures(texts: list[str]) -> list[np.ndarray]:
    """The distinct 32-bit signatures of each text in order; a text without any gets one from all its bytes."""
    anchors = np.sort(split_words(pa.array(ANCHORS), lower=True).hashes)
    words = split_words(pa.array(texts, pa.large_string()), lower=True, separators=SEPARATORS)
    found = anchors[np.minimum(np.searchsorted(anchors, words.hashes), len(anchors) - 1)]
    is_anchor = found == words.hashes
    content = np.flatnonzero(~is_anchor)
    spots = np.flatnonzero(is_anchor)
    after = np.searchsorted(content, spots)
    text_end = words.bounds[1:][np.searchsorted(words.bounds, spots, side="right") - 1]
    whole = after + CHAIN <= len(content)
    spots, after, text_end = spots[whole], after[whole], text_end[whole]
    whole = content[after + CHAIN - 1] < text_end
    spots, after = spots[whole], after[whole]
    chain = words.hashes[spots]
    for step in range(CHAIN):
        chain = mix(chain + words.hashes[content[after + step]])
    bounds = np.searchsorted(spots, words.bounds)
    short = (chain >> np.uint64(32)).astype("<u4")
    sets = [np.unique(short[a:b]) for a, b in zip(bounds, bounds[1:])]
    return [s if len(s) else np.array([zlib.crc32(t.encode())], "<u4") for s, t in zip(sets, texts)]


def fingerprints(texts: list[str]) -> list[str]:
    """The sorted signatures of each text in base64, four bytes each.  Equal texts get equal fingerprints."""
    return [base64.b64encode(s.tobytes()).decode() for s in _signatures(texts)] if texts else []


@F.pandas_udf(T.StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    """``fingerprints`` of a column; null counts as empty."""
    texts = text.fillna("").tolist()
    return pd.Series([f for at in range(0, len(texts), 256) for f in fingerprints(texts[at : at + 256])], dtype=object)


def set_likeness(a: str, b: str, least: float = 0.0) -> float:
    """Jaccard coefficient of two fingerprints; 0 below ``least``."""
    if a == b:
        return 1.0
    small, large = sorted((len(a), len(b)))
    if small < least * (large - 3):  # the smaller set over the larger bounds the result
        return 0.0
    x, y = (np.frombuffer(base64.b64decode(v), "<u4") for v in (a, b))
    both = len(np.intersect1d(x, y, assume_unique=True))
    found = both / (len(x) + len(y) - both)
    return found if found >= least else 0.0


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Column with the Jaccard coefficient of two fingerprint columns.

    Results below ``least`` are 0; pairs whose set sizes rule it out are not
    compared.  Null with anything gives null.
    """

    @F.pandas_udf(T.DoubleType())
    def compare(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([None if i is None or j is None else set_likeness(i, j, least) for i, j in zip(x, y)], dtype=float)

    return compare(a, b)

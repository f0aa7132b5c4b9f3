"""Small tables for the tests."""

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"

#: Made up for the tests: nothing, white space only, signs outside the BMP, no letters.
ODD_TEXTS = [None, "", " \t\n", "\x0b\x0c\r", "a", "A", "é ñ ß İ Σας", "𝒳 😀 end", "12 34 -- ..", "x" * 40_000, "word " * 9_000]


def documents(spark, texts, lang="en", source="here"):
    """One document for each text, numbered from 0, or for each (id, text)."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, lang, source, None if t is None else len(t)) for i, t in rows], DOCUMENT)

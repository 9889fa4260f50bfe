"""Small tables that the tests build."""

# Invented texts with odd cases: nulls, blanks, repeats, copies that differ in
# a word, shared lines, non-ASCII letters, all kinds of white space.
LONG = " ".join(f"word{i % 97}x{i % 13}" for i in range(3_000))
BASE = " ".join(f"term{i}" for i in range(400))
DOCUMENTS = [
    (1, None, "en", "web"), (2, "", "en", None), (3, " \t\n ", "de", "web"), (4, "one", None, "news"),
    (5, "one two", "en", "news"), (6, BASE, "en", "web"), (7, BASE, "en", "web"), (8, BASE.replace("term200", "changed"), "en", "web"),
    (9, BASE.upper() + "\n\n", "en", "books"), (10, LONG, "fr", "books"), (11, LONG + "\nShared footer line", "fr", "Books"),
    (12, "  shared FOOTER line\x0b\nmy own line, long enough\n  shared footer line", "en", None),
    (13, "shared footer line\nshort\nshort", "en", "web"), (14, "short\nÉtÉ shared footer line", "es", ""),
    (15, "ÉtÉ SHARED footer line\r\n\r\n", "es", "é"), (16, "a-b, c.d; " * 30, "en", "web"), (20, None, None, None),
]


def documents(spark, rows=DOCUMENTS):
    return spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")


def table(df, key):
    """Rows as dictionaries by the value of ``key``."""
    return {r[key]: r.asDict(recursive=True) for r in df.collect()}

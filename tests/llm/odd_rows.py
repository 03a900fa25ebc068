"""Made-up documents for the tests: NULLs, empty and long texts, repeats, ties and other scripts."""

LINE = "The quick brown fox jumps over the lazy dog near the old river bank today."

#: (doc_id, text, size, row_number): the last two are extra columns whose names operators use themselves.
DOCUMENTS = [
    (1, LINE, 1, "a"),
    (2, f"{LINE}\n{LINE}\n\n{LINE}", 2, None),
    (3, None, 3, "c"),
    (4, "", None, "d"),
    (5, "  \t\n\x0b\x0c\r ", 5, "e"),
    (6, "one", 6, "f"),
    (7, "one   ", 7, "f"),
    (7, "one   ", 7, "f"),
    (8, "Zażółć gęślą jaźń 日本語のテキスト 🙂🙂 it's 12345 ½ don t", 8, "g"),
    (9, "word " * 40_000, 9, "h"),
    (10, "x" * 30_000, 10, "i"),
    (11, " ".join(f"w{i}x" for i in range(9_000)), 11, "j"),
    (None, "no id at all", 12, "k"),
    (None, None, None, None),
    (12, "<|endoftext|> is ordinary text here ▁▁ and\x00 a zero byte", 13, "l"),
    (13, "Home | About | Contact | Login\n" + LINE, 14, "m"),
]
SCHEMA = "doc_id long, text string, size long, row_number string"


def documents(spark, rows=DOCUMENTS):
    return spark.createDataFrame(rows, SCHEMA)

"""Small texts made up for the tests, odd ones among them."""

import random

ODD = [None, "", " \n\t ", "\n", "a", "é", "x" * 30_000, "!?" * 500, "\u00a0\u3000 \u2003x\u2003 y", "it's we'll ''s !'s 'tis", "tab\tand  two   blanks \n\n end ", "日本語のテキスト。これは", "👩‍👩‍👧 🎉🎉", "<|endoftext|> and<|endoftext|>x <|endoftext", "a\r\nb\r\r\n c", "0" * 3000, "\x1c\x1d \x85 z"]


def texts(n: int, seed: int = 1, words: int = 60) -> list[str]:
    pick = random.Random(seed)
    syllables = ["an", "be", "cor", "du", "el", "fi", "gra", "ho", "im", "ju", "ka", "lo"]
    return [
        " ".join("".join(pick.choices(syllables, k=pick.randint(1, 4))) + pick.choice(["", "", "", ",", ".", ".\n"]) for _ in range(pick.randint(words, 2 * words)))
        for _ in range(n)
    ]


def table(spark, rows: list, columns: str = "doc_id long, text string"):
    return spark.createDataFrame([(i, t) for i, t in enumerate(rows)] if columns.startswith("doc_id long, text string") else rows, columns)

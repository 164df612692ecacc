import pytest

#: Texts that are easily mishandled: none, empty, only spaces, one word, repeats, odd white space, very long.
ODD_TEXTS = [
    None,
    "",
    "   \n\t ",
    "word",
    "Two words",
    "same same same same same same",
    "tab\tand\x0bother\x0cspace\r\nand\xa0no break\x85 or \x1c these",
    "  leading and   many    spaces  \n\n  between  ",
    "été über ñandú 中文 🙂🙂 end",
    "it's they'll 's <|endoftext|>  <|endoftext|> here",
    "long " * 30_000 + "end",
    "x" * 20_000,
]


@pytest.fixture(scope="session")
def odd_rows():
    """Documents with odd texts, each twice, and a NULL id."""
    rows = [(k, text) for k, text in enumerate(ODD_TEXTS + ODD_TEXTS)]
    return [*rows, (None, "a row without an id")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd rows with further columns whose names an operator might use itself."""
    frame = spark.createDataFrame(odd_rows, "doc_id long, text string")
    return frame.selectExpr("*", "1 as row", "'x' as h", "2 as bits", "3 as n", "4L as start", "5 as spans", "'y' as word").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")

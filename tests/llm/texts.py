"""Made-up documents for the tests of the document operators."""

DOCS = "doc_id bigint, text string, component string, island string"


def odd_docs(spark, texts):
    """Documents numbered from 0, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, "x", None) for k, t in enumerate(texts)], DOCS)


def sentence(draw, words):
    """Random words, different in every call."""
    return " ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(3, 8))) for _ in range(words))

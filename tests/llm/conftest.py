import pytest


@pytest.fixture(scope="session")
def ranks():
    from csvstitch.llm.jobs import byte_ranks

    return byte_ranks()


@pytest.fixture(scope="session")
def table(spark):
    """Builds a table of texts that also has columns named like those that operators make."""

    def build(texts, ids=None, **columns):
        rows = [(k if ids is None else ids[k], text, "x", 0.5, *(c[k] for c in columns.values())) for k, text in enumerate(texts)]
        extra = "".join(f", {name} {'int' if name in ('toxic', 'quality') else 'string'}" for name in columns)
        return spark.createDataFrame(rows, f"doc_id bigint, text string, id string, n_words double{extra}")

    return build

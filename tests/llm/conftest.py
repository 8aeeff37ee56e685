import pytest

from barcast.llm.inputs import resolve_tokenizer

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture(scope="session")
def tokenizer():
    return resolve_tokenizer()


@pytest.fixture(scope="session")
def plain_ids():
    """Return a function that encodes text to token ids directly with the tokenizer library."""
    reference_tokenizer = resolve_tokenizer()
    reference_tokenizer.encode_special_tokens = True
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture
def unmerged_tasks(spark):
    """Disable AQE partition coalescing so that tests can see how small inputs are partitioned."""
    spark.conf.set(COALESCE_PARTITIONS_KEY, "false")
    yield
    spark.conf.unset(COALESCE_PARTITIONS_KEY)

import pytest

from packhouse.llm import pii, pii_examples


@pytest.fixture(scope="session")
def detector(spark):
    return pii.fit_detector(pii_examples.generate_synthetic_examples(spark))

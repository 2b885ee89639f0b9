import pytest
from pyspark.sql import SparkSession

from pairgauge.llm.toxicity import ToxicityModel, train_toxicity
from tests.llm.corpus import (
    make_documents,
    make_labels,
    generate_text,
    generate_toxic_text,
)


@pytest.fixture(scope="session")
def rudeness_model(session: SparkSession) -> ToxicityModel:
    """Train a toxicity model to detect the synthetic toxic words."""
    labels = [int(seed % 5 == 0) for seed in range(400)]
    texts = [
        generate_toxic_text(seed) if label else generate_text(seed, 20 + seed % 50)
        for seed, label in enumerate(labels)
    ]
    return train_toxicity(make_documents(texts), make_labels(labels))

import pytest
from pyspark import cloudpickle

import strata

# Python workers may start in any folder: ship the package's functions by value.
cloudpickle.register_pickle_by_value(strata)


@pytest.fixture
def documents(spark):
    """Makes a documents table from texts; ids count from 0, and one column clashes with results."""
    def make(texts):
        rows = [(i, t, "en", "s", len(t or ""), "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, n_chars long, component_id string")
    return make

import os
from pathlib import Path
from uuid import uuid4

import pytest

from tests.support import LEXICON, MODIFIERS, NO_BROADCASTS, create_df, settings
from tidings import schemas
from tidings.operators.scoring import LexiconScorer
from tidings.operators.word_lists import WordLists
from tidings.scaling.scratch import CHECKPOINT_DIR_CONF
from tidings.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        master="local[*,2]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get(CHECKPOINT_DIR_CONF, None) is None:
        session.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def word_tables(spark):
    lexicon = create_df(spark, schemas.LEXICON, LEXICON.items())
    return lexicon, create_df(spark, schemas.WORD_MODIFIERS, MODIFIERS)


@pytest.fixture(scope="session")
def scorer(word_tables):
    return LexiconScorer(WordLists(*word_tables))


@pytest.fixture(params=[{}, NO_BROADCASTS], ids=["broadcast", "shuffled"])
def both_join_ways(spark, request):
    """Run a test twice: with default settings, then with the shuffle joins used for large tables."""
    with settings(spark, request.param):
        yield


@pytest.fixture
def url():
    """Return a JDBC URL for a new in-memory Derby database (bundled with Spark, no port needed)."""
    return f"jdbc:derby:memory:{uuid4().hex};create=true"


@pytest.fixture
def few_partitions(spark):
    """Reduce shuffle partitions, as each micro-batch checkpoints every state partition, however small."""
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield

import pytest

from orderlens.operators.scorers import Lexicon, LexiconScorer
from orderlens.session import build_session
from tests.awkward_data import LEXICON, generate_edge_case_exports
from tests.support import create_export_df, write_exports


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "2",
        # Use a time zone with daylight saving time; results must not depend on it.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        # On tiny inputs, compiling code takes longer than running it.
        "spark.sql.codegen.wholeStage": "false",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        # Query plan tests look up SQL executions by their index in the session history.
        "spark.sql.ui.retainedExecutions": "100000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_exports(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_exports()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def lexicon(spark):
    words = ({"word": word, "polarity": polarity} for word, polarity in LEXICON.items())
    return Lexicon(create_export_df(spark, "sentiment_lexicon", words))


@pytest.fixture(scope="session")
def scorer(lexicon):
    return LexiconScorer(lexicon)

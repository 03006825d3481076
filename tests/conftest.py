import os
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hrefinery.operators.joins import BROADCAST_LIMIT_SETTING
from hrefinery.operators.suffixes import SuffixList
from hrefinery.schemas import TABLE_SCHEMAS
from tests.helpers import session_setting
from tests.samples import SUFFIX_RULES


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from tuples and either a DDL schema or an input table name."""

    def create_df(rows, schema):
        struct_type = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
        records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
        )

    return create_df


@pytest.fixture(scope="session")
def suffixes(frame):
    return SuffixList(frame(SUFFIX_RULES, "suffix_rules"))


@pytest.fixture(scope="module")
def start_queries(request, spark):
    """Yield a function that runs the ``query`` of each selected test in the module on a folder and returns futures.

    Small queries spend most of their time on planning, so running a few concurrently speeds up the tests.
    """

    def submit_queries(folder):
        callspecs = (
            getattr(item, "callspec", None)
            for item in request.session.items
            if item.module is request.module
        )
        queries = dict.fromkeys(
            spec.params["query"]
            for spec in callspecs
            if spec and "query" in spec.params
        )
        return {
            query: pool.submit(lambda query_fn=query: query_fn(spark, folder).toArrow())
            for query in queries
        }

    pool = ThreadPoolExecutor(4)
    yield submit_queries
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins so that every join runs as if both sides were large."""
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, BROADCAST_LIMIT_SETTING, "-1"),
    ):
        yield

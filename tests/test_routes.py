"""Route matching on small rows built here."""

from pyspark.sql import functions as F

from logtide.operators.routes import match_routes, query_param_counts
from logtide.operators.sessions import page_rank

CATALOG = [
    (1, "post", "/articles", None, "page", 1.0),
    (2, "post", "/articles", "topic=music", "page", 1.0),
    (3, "post", "/articles/{id}", None, "page", 1.0),
    (4, "post", "/articles/search", "q=", "page", 1.0),
    (5, "user", "/v1/2fa", None, "api", 1.0),
    (6, "post", "/.env", None, "probe", 0.0),
]
REQUESTS = [
    (0, "post", "https://p.test/articles"),
    (1, "post", "https://p.test/articles?topic=music&page=2"),
    (2, "post", "https://p.test/articles?topic=musical"),
    (3, "post", "https://p.test/articles/123"),
    (4, "post", "https://p.test/articles/12a"),
    (5, "post", "https://p.test/articles/search?q"),
    (6, "post", "https://p.test/articles/search?x=1"),
    (7, "user", "https://u.test/v1/2fa"),
    (8, "user", "https://u.test/v1/3fa"),
    (9, "user", "https://u.test/articles"),
    (10, "post", "https://p.test/articles/{id}"),
]
EXPECTED = {0: 1, 1: 2, 2: 1, 3: 3, 4: None, 5: 4, 6: None, 7: 5, 8: None, 9: None, 10: None}


def test_match_routes(spark):
    cat = spark.createDataFrame(CATALOG, "route_id bigint, service string, path string, query string, kind string, weight double")
    req = spark.createDataFrame(REQUESTS, "offset bigint, service string, url string")
    got = {r.offset: r.route_id for r in match_routes(req, cat).collect()}
    assert got == EXPECTED


def test_query_param_counts(spark):
    rows = [
        ("s", "t", 0, 0, "https://h/x?a=1&a=2&b"),
        ("s", "t", 0, 1, "https://h/x?a=1&&c="),
        ("s", "t", 0, 2, "https://h/x"),
        ("s", "t", 0, 3, "https://h/x?"),
    ]
    df = spark.createDataFrame(rows, "service string, topic string, partition int, offset bigint, url string")
    got = {r.name: (r.requests, r.distinct_values) for r in query_param_counts(df).collect()}
    assert got == {"a": (2, 2), "b": (1, 1), "c": (1, 1)}


def test_rank_works_out_transitions_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(transitions):
        read.add(1)
        return transitions

    moves = spark.createDataFrame([("s", "/a", "s", "/b", 1), ("s", "/b", "s", "/a", 1)],
                                  "from_service string, from_path string, to_service string, to_path string, transitions long")
    moves = moves.withColumn("transitions", F.udf(counted, "long")("transitions"))
    ranks = page_rank(moves, lambda df: spark.createDataFrame(df.collect(), df.schema), tolerance=0.1).collect()
    assert sorted((r.path, round(r.rank, 6)) for r in ranks) == [("/a", 0.5), ("/b", 0.5)] and read.value == 2

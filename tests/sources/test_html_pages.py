from downrange.sources.html_pages import parse_tables


def test_parse_tables_limits_arrow_batch_size_unless_already_configured(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    pages_df = session.range(1).selectExpr("id AS page_id", "'' AS html")
    parse_tables(pages_df, ["tag"])
    assert session.conf.get(config_key) == str(4 << 20)
    session.conf.set(config_key, "1000")
    parse_tables(pages_df, ["tag"])
    assert session.conf.get(config_key) == "1000"

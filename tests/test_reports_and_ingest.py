import datetime as dt

from docsort.operators import reports

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def _reports(spark):
    rows = [
        (1, 10, "a.pdf", "x" * 1001, "Radiology", 50.0, '["scan"]', T0),
        (2, 10, "b.pdf", "short", None, None, None, T0 + dt.timedelta(seconds=1)),
        (3, 11, "text_input.txt", None, "Unknown", 20.0, "", T0),
        (4, 10, "c.pdf", "y", "Radiology", 60.0, "[]", T0 + dt.timedelta(seconds=1)),
    ]
    schema = "id long, user_id long, filename string, extracted_text string, category string, confidence double, keywords string, created_at timestamp_ntz"
    return spark.createDataFrame(rows, schema)


def _categories(spark):
    return spark.createDataFrame(
        [("Radiology", "i", "#fff", "#000", "imaging", ["rain", "cat", "dog"])],
        "category string, icon string, color string, bg string, description string, keywords array<string>",
    )


def test_owner_must_match_to_read_or_delete(spark):
    r = _reports(spark)
    req = spark.createDataFrame([(1, 10), (3, 99), (42, 10)], "id long, user_id long")
    assert [x.id for x in reports.get_reports(r, req).collect()] == [1]
    assert sorted(x.id for x in reports.delete_reports(r, req).collect()) == [2, 3, 4]


def test_show_reports_view(spark):
    r = _reports(spark)
    req = r.select("id", "user_id")
    rows = {x.id: x for x in reports.show_reports(r, req, _categories(spark)).collect()}
    assert rows[1].text_view == "x" * 1000 + "..." and rows[1].icon == "i" and rows[1].keywords == ["scan"]
    assert rows[2].keywords == [] and rows[2].icon is None and rows[3].keywords == []


def test_history_positions(spark):
    rows = {x.id: x for x in reports.report_history(_reports(spark)).collect()}
    assert (rows[4].position, rows[2].position, rows[1].position, rows[3].position) == (1, 2, 3, 1)
    assert rows[1].created_text == "2025-01-01 12:00:00" and rows[3].preview is None


def test_register_users(spark):
    users = spark.createDataFrame([(5, "Ann", "ann@x.org", T0)], "id long, name string, email string, created_at timestamp_ntz")
    # Made-up sign-ups: padded known address, same address in another case, a repeat.
    signups = spark.createDataFrame(
        [
            (1, " Bob ", "  ann@x.org ", T0),
            (2, "Ann2", "ANN@x.org", T0 + dt.timedelta(seconds=5)),
            (3, "Cy", "cy@x.org", T0 + dt.timedelta(seconds=1, microseconds=5)),
            (4, "Cy again", "cy@x.org", T0 + dt.timedelta(seconds=9)),
        ],
        "signup_id long, name string, email string, submitted_at timestamp_ntz",
    )
    new, rejected = reports.register_users(users, signups)
    got = {r.signup_id: (r.id, r.email, str(r.created_at)) for r in new.collect()}
    assert got == {3: (6, "cy@x.org", "2025-01-01 12:00:01"), 2: (7, "ANN@x.org", "2025-01-01 12:00:05")}
    assert {r.signup_id: r.reason for r in rejected.collect()} == {1: "email_registered", 4: "duplicate_signup"}

"""Jobs that change accounts leave their tables behind, and these agree with the rows returned."""

from pyspark.sql import functions as F

from recordmill import jobs


def left(spark, folder, job, snapshot):
    return jobs._publication(spark, folder, job, snapshot).latest


def test_account_jobs_publish_their_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    t = jobs.Tables(spark, folder)
    outcomes = jobs.metered_request_batch(spark, folder)
    charged = outcomes.where("status = 'accepted'").agg(F.count("*"), F.sum("credits_charged")).first()
    metered = left(spark, folder, "metered", "credits")
    assert metered("usage_logs").agg(F.count("*"), F.sum("credits_used")).first() == charged
    last = {r["user_id"]: r["credits_balance"] for r in metered("credits").collect()}
    logged = jobs.build_usage_log(spark, folder)
    assert logged.agg(F.count("*"), F.sum("credits_used")).first() == charged and "created_date" not in logged.columns
    summary = jobs.reconcile_balances(spark, folder).collect()
    assert all(r["difference"] == 0 and last.get(r["user_id"], 0) in (r["closing"], None) for r in summary)

    signups = {r["status"]: r["n"] for r in jobs.register_signups(spark, folder).groupBy("status").agg(F.count("*").alias("n")).collect()}
    after = left(spark, folder, "signups", "users")
    assert after("users").count() == t.users.count() + signups["accepted"]
    assert after("api_keys").count() == t.api_keys.count() + signups["accepted"]
    assert after("rejected").count() == sum(signups.values()) - signups["accepted"]

    jobs.apply_topups(spark, folder)
    unknown = t.topups.join(t.users.select(F.col("email").alias("user_email")), "user_email", "left_anti").count()
    assert left(spark, folder, "topups", "credits")("unknown_emails").count() == unknown
    assert jobs.split_corrupt_json_lines(spark, folder).count() == left(spark, folder, "corrupt-lines", "landing_files")("quarantine").count()

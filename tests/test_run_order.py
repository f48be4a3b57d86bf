"""Steps of a migration. The job lists are made up for the test."""

from lakemirror.operators.run_order import run_order
from lakemirror.sources.tables import SCHEMAS


def copy(job, source, target, account="a"):
    return (job, "w", job, account, account, "c", "c", source, target)


def order(spark, copies, checks=()):
    got = run_order(spark.createDataFrame(copies, SCHEMAS["copy_jobs"]),
                    spark.createDataFrame(list(checks), SCHEMAS["check_jobs"])).collect()
    return {(r.kind, r.job_id): (r.depends_on, r.step) for r in got}


def test_chains_cycles_and_nested_folders(spark):
    copies = [
        copy(1, "raw", "stage/x"),
        copy(2, "stage", "mart"),          # reads the folder above what 1 writes
        copy(3, "mart/day", "out"),        # reads a folder below what 2 writes
        copy(4, "martini", "elsewhere"),   # only the name starts alike
        copy(5, "p", "q"), copy(6, "q", "p"),
        copy(7, "q/z", "r"),               # waits for the cycle of 5 and 6
        copy(8, "self", "self/backup"),    # its own destination doesn't count
        copy(9, "stage", "mart", "other"),
    ]
    checks = [(1, "w", 1, "a", "a", "c", "c", " /mart/day/ ", "out", None),
              (2, "w", 2, "a", "a", "c", "c", "mart", "mart/day", None),  # one writer of both tables
              (3, "w", 3, "a", "a", "c", "c", "r", "none", None)]
    assert order(spark, copies, checks) == {
        ("copy", 1): (0, 1), ("copy", 2): (1, 2), ("copy", 3): (1, 3), ("copy", 4): (0, 1),
        ("copy", 5): (1, None), ("copy", 6): (1, None), ("copy", 7): (1, None), ("copy", 8): (0, 1),
        ("copy", 9): (0, 1), ("check", 1): (2, 4), ("check", 2): (1, 3), ("check", 3): (1, None)}


def test_no_jobs_and_only_a_cycle(spark):
    assert order(spark, []) == {}
    assert order(spark, [copy(1, "p", "q"), copy(2, "q", "p")]) == {("copy", 1): (1, None), ("copy", 2): (1, None)}

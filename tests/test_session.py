from cadenza.session import new_run_dir, shared_dir


def test_run_dirs_are_unique_below_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(base) and b.startswith(base)

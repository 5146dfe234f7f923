import pytest


@pytest.fixture(autouse=True)
def few_partitions(request):
    """Use three shuffle partitions, which is enough to exercise shuffles on these tiny tables."""
    if "spark" in request.fixturenames:
        request.getfixturevalue("configure")({"spark.sql.shuffle.partitions": "3"})

from collections.abc import Iterator

import pytest

from tests.llm.corpus import NO_BROADCAST_CONF
from tests.support import settings


@pytest.fixture
def nothing_broadcast(spark) -> Iterator[None]:
    with settings(spark, NO_BROADCAST_CONF):
        yield

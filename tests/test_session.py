"""The checkpoint folder: private only where everything runs in one process."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from cooplens import session


def _session(master):
    conf = {}
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None,
                              setCheckpointDir=lambda folder: conf.__setitem__("set", folder))
    settings = SimpleNamespace(get=lambda key, default: conf.get(key, default), set=conf.__setitem__)
    return SimpleNamespace(conf=settings, sparkContext=context)


@pytest.mark.parametrize("master", ["local", "local[*]"])
def test_a_local_session_gets_a_private_folder(master):
    assert "cooplens-ckpt-" in session.ensure_checkpoint_dir(_session(master))


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"])
def test_a_cluster_needs_a_shared_folder(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.ensure_checkpoint_dir(_session(master))

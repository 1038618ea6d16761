from unittest.mock import Mock

import pytest
from tabloom.session import (
    TUNING_DEFAULTS,
    ensure_checkpoint_dir,
    apply_tuning_defaults,
)


def make_session(master, conf):
    session = Mock(**{"conf.get": conf.get, "sparkContext.master": master})
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_requires_explicit_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(make_session("yarn", {}))
    session = make_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert ensure_checkpoint_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_tuning_defaults_do_not_override_existing_config():
    configured_key, *unset_keys = TUNING_DEFAULTS
    session = apply_tuning_defaults(make_session("yarn", {configured_key: "chosen"}))
    assert [call.args[0] for call in session.conf.set.call_args_list] == unset_keys

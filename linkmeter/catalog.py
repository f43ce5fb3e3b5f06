"""Registry of jobs by name, used by the CLI and schedulers."""

from linkmeter.plans import (
    accounting,
    billing,
    captures,
    forecasting,
    history,
    inventory,
    mib,
    polling,
    security,
    steps,
    traffic,
    traps,
)
from linkmeter.streaming import monitors
from linkmeter.streaming import polling as poll_streams
from linkmeter.streaming import samples as sample_streams
from linkmeter.streaming import traps as trap_streams

_MODULES = (
    accounting,
    billing,
    history,
    traffic,
    forecasting,
    inventory,
    polling,
    captures,
    traps,
    security,
    mib,
    steps,
    sample_streams,
    poll_streams,
    trap_streams,
    monitors,
)

JOBS = {name: getattr(module, name) for module in _MODULES for name in module.__all__}

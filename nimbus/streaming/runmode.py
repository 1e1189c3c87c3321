"""Run modes shared by the streaming jobs."""

CONTINUOUS = "continuous"
AVAILABLE_NOW = "available-now"
RUN_MODES = (CONTINUOUS, AVAILABLE_NOW)


def check_run_mode(mode: str) -> str:
    """Return ``mode`` if known; raise ``ValueError`` before anything is read."""
    if mode not in RUN_MODES:
        raise ValueError(f"run mode must be one of {', '.join(RUN_MODES)}, not {mode!r}")
    return mode


def apply_trigger(writer, mode: str, interval: str = None):
    """``continuous`` starts a micro-batch every ``interval``, or as soon as the
    last one is done, and runs until stopped; ``available-now`` drains what is there in micro-batches and exits."""
    if check_run_mode(mode) == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval) if interval else writer

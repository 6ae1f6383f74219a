"""In-season streaming jobs that update stored tables as records sync from field devices.

Devices can stay offline for weeks and late-arriving records must still be counted, so these jobs
set no watermark. Results do not depend on arrival order, batch size or restarts.
"""

"""Sources and sinks: the partitioned JSON lake, its manifests and its catalog table."""

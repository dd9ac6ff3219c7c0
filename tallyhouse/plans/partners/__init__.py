"""Jobs that process CSV order files delivered by partners."""

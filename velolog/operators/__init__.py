"""DataFrame -> DataFrame operators over log lines, rides, riders and requests."""

"""DataFrame -> DataFrame operators. None of them creates a session or brings
table rows to the driver."""

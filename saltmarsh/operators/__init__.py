"""DataFrame -> DataFrame building blocks: joins, revenue, skew, salting, diagnostics,
sales cleaning and event-log parsing."""

"""DataFrame operators not built into Spark. They work on keys and timestamps, independently of views and stores."""

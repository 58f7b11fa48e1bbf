"""DataFrame-to-DataFrame operators: scoring bases, monthly analytics, dashboard answers,
profiling statistics, merging, star loading and forecast reduction."""

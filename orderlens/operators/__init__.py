"""DataFrame operators: staging, marts, dashboard metrics, profiling and checks."""

"""DataFrame operators: ids, unions, marts, profiling and analytics."""

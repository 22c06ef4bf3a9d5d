"""Jobs that chain operators and write or publish the results."""

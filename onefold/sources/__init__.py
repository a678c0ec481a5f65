"""Reading inputs and configuration, and publishing results."""

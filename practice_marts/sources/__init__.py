"""Input readers and versioned tables with daily partition overwrites and time travel."""

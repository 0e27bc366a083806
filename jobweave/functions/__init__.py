"""Column expressions for job posting text. All run in the JVM without starting a Python worker."""

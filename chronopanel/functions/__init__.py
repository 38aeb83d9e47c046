"""Column expressions that run entirely in the JVM."""

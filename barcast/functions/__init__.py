"""Column expressions. All of them use Spark built-ins and run inside the JVM."""

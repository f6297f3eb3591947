"""Column expressions. All use Spark built-ins, so they stay within whole-stage codegen."""

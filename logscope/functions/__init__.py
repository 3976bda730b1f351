"""Column expressions for Common Log Format lines."""

"""Keep the driver of a long-running job within its container's memory limit."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# The JMX operation behind ``jcmd <pid> System.trim_native_heap``. Not every JVM supports it.
_COMMANDS = "com.sun.management:type=DiagnosticCommand"
_TRIM = "systemTrimNativeHeap"
_INVOKE_PARAMETERS = (
    "javax.management.ObjectName",
    "java.lang.String",
    "[Ljava.lang.Object;",
    "[Ljava.lang.String;",
)


def release_driver_memory(spark: SparkSession) -> bool:
    """Release the driver JVM's freed native memory to the OS, and return whether the JVM supports this.

    Compiling a step allocates off-heap memory. Once freed, the C allocator retains it in arenas shared
    by a few threads each, so a job with many steps accumulates hundreds of megabytes of unused memory.
    """
    java = spark._jvm.java
    management = spark._jvm.javax.management

    def to_java_array(element_type, *values):
        java_array = spark.sparkContext._gateway.new_array(element_type, len(values))
        java_array[:] = values
        return java_array

    # The server's implementation class is not public, so look up the method on the interface.
    parameter_types = to_java_array(
        java.lang.Class, *map(java.lang.Class.forName, _INVOKE_PARAMETERS)
    )
    invoke = java.lang.Class.forName("javax.management.MBeanServer").getMethod(
        "invoke", parameter_types
    )
    server = java.lang.management.ManagementFactory.getPlatformMBeanServer()
    try:
        invoke.invoke(
            server,
            to_java_array(
                java.lang.Object, management.ObjectName(_COMMANDS), _TRIM, None, None
            ),
        )
    except Py4JJavaError:
        return False
    return True
